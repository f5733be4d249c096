"""Column expressions: time and number grammars, message encoding."""
