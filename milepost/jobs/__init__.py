"""Job entry points: each takes input paths and a home folder, and reads, transforms and writes data."""
