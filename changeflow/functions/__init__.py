"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python per row."""
