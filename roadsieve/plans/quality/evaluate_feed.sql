SELECT * FROM feed
