"""Table and stream sources, and the sinks the jobs write to."""
