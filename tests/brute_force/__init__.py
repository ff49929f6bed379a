"""Brute-force reference implementations that compute each job's expected output event by event in plain Python."""
