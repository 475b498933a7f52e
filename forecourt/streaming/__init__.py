"""Streaming jobs that process new files in an input folder and resume from a checkpoint."""
