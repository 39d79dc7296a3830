"""Identity resolution jobs that link records of the same person missed by exact matching on name and email."""
