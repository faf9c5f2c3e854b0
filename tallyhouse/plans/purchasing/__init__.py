"""Jobs for purchase orders placed with suppliers."""
