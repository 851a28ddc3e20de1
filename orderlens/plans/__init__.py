"""Multi-step plans: export, batch merges, and the resumable analytics run."""
