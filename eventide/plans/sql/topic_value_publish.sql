-- Every sensor line as one message value.
SELECT line AS value FROM sensor_lines
