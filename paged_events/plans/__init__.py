"""Assignment of time ranges to workers: run settings, chunk plans and checkpoints."""
