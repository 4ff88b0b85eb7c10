"""Iterative graph algorithms that trace value transfers between addresses."""
