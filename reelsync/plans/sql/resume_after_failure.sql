-- The rerun ends as an undisturbed cycle.
{{sync_cycle}}
