"""Column expressions shared by the jobs: text, time, network and labels."""
