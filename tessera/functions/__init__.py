"""Column expressions shared by the jobs: cleansing, parsing and small scalar helpers."""
