"""Jobs that persist their results between runs and can resume after an interruption at any point."""
