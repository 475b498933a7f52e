"""Column expressions and the HTML parser that runs on executors."""
