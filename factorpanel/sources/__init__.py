"""Read the landed input tables and parse their raw documents into rows."""
