"""Grid loss analysis: meter fraud, meter faults and technical losses at substations."""
