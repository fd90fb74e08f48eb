"""Models fitted to athletes' training history."""
