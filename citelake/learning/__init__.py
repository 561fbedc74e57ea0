"""Models trained on the mirror to impute missing record fields. All models are deterministic."""
