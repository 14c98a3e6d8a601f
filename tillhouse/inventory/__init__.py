"""Stock levels, cost of goods sold, open purchases and replenishment planning."""
