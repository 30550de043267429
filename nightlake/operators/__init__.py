"""DataFrame -> DataFrame operators of a load: window, clean, conform, encrypt, check."""
