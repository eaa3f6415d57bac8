"""Readers and writers for trip data and job results."""
