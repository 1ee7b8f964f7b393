"""End-to-end pipelines: the full refresh and the nightly run, with reporting and publishing."""
