"""The silver layer: a star schema with five dimensions and three fact tables."""
