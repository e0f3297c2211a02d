"""Column expressions that read raw export text and label codes."""
