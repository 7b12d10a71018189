"""Column expression helpers. None of them trigger a shuffle or perform I/O."""
