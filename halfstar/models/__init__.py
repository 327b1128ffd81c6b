"""Rating models: fitting, tuning, scoring and recommending."""
