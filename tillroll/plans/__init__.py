"""Multi-step warehouse jobs: loads, refreshes and end-to-end builds."""
