"""Test data builders. All generated data, including corrupted bytes, is synthetic."""
