"""Multi-step batch jobs: loads, staged runs and lake maintenance."""
