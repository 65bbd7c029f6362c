"""Column-level building blocks: strict JSON access and the profiles' rules."""
