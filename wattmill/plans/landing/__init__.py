"""Jobs for landing zone files: bronze loads, the city sensor network, crises and factories."""
