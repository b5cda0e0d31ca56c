"""Read-only fleet reports. DataFrame parameters are named after their input tables."""
