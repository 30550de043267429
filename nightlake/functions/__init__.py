"""Column expressions shared by the operators: text cleaning, type rules and crypto."""
