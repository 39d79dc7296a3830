"""Reports on the warehouse for analysts and marketing."""
