"""Load jobs: build the new target, publish it in one step, and audit the run."""
