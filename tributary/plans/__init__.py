"""Jobs: each reads its input tables from a folder and composes operators."""
