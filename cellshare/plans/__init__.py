"""End-to-end jobs composed from the operators: reports, checks and exports."""
