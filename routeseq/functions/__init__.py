"""Column expressions and the column-name grammar of the wide exports."""
