"""Write the step log for customer loads and reconstruct runs from it."""
