"""Column expressions. None of them starts a job or runs Python on an executor."""
