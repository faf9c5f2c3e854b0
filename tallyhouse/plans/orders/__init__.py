"""Jobs for customer orders and order picking."""
