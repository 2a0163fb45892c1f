"""Analysis of traffic between cameras: trips, travel times and the camera network graph."""
