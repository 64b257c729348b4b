"""Column expressions. They read no files and start no jobs."""
