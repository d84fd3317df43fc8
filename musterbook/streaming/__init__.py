"""Structured Streaming jobs that process files as they arrive in the landing folder.

Each `build_..._writer` function turns a streaming DataFrame into a writer that can be started with any
trigger. Each `stream_...` entry point runs a writer over all available data and returns the result. Reusing
an `output_path` resumes from its checkpoint; by default, each run starts from the beginning in scratch space.
"""
