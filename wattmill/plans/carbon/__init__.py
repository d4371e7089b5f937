"""Carbon accounting: emissions, carbon cost, compliance and demand coverage."""
