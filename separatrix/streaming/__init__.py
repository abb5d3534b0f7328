"""Structured Streaming jobs.

Each job processes the files that arrived since its last run and returns its current result. It
checkpoints to ``output_dir``, so rerunning it with the same directory resumes the stream with
exactly-once semantics, even after a failure. Pass a trigger interval as ``every`` to keep the job
running instead.

Jobs that deduplicate keep every key in state, so a row is counted once no matter how late or how
often it arrives.
"""
