"""Analysis of dashboard load test results and fleet behaviour under load."""
