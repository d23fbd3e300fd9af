"""The NumPy and Arrow steps that tasks run on one bounded batch or block of rows."""
