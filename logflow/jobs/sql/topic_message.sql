SELECT topic, message FROM records
