"""Data profiling for raw deliveries and the feature matrices built from them."""
