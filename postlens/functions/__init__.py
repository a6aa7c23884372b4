"""Column expressions shared by the jobs: payload parsing, scores, event times and text helpers."""
