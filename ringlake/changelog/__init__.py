"""Change log jobs: current state, history, merges, snapshot-based change data capture and reconciliation."""
