SELECT * EXCLUDE (count_day, acuracia) FROM counts
