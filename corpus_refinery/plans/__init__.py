"""Jobs that read and write the lake, and the named queries built on them."""
