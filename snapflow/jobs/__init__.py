"""Jobs that apply the operators and write to a store. Each is safe to rerun after an interruption."""
