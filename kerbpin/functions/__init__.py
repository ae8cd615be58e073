"""Column expressions. All run inside the JVM, and none fails on a malformed value."""
