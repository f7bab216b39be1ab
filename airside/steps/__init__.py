"""Individual pipeline steps, for inspecting intermediate results."""
