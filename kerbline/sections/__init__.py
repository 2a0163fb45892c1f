"""Analysis of reading locations and vehicle movement within road sections."""
