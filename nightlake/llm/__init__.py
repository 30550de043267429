"""Operators that prepare text, chats, vectors and web archives as training data."""
