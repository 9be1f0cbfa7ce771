"""The layered jobs: bronze loads, silver validation, gold marks, daily batch and reports."""
