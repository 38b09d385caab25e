"""Dashboard queries over the marts, optionally filtered by slicers."""
