"""Column-expression building blocks: key folding and typed parsing."""
