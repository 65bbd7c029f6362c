"""Readers for the service's raw inputs and keyed stores."""
