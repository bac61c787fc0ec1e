"""Jobs that compose operators into pipelines, reading sources and writing results."""
