"""Streaming jobs: file and text-line streams, merge-log sinks, windowed counts, live scoring."""
