"""Reports on the staged logs: revenue growth, payment failures, at-risk customers and recommended fixes."""
