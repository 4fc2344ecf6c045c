-- Corpus lines containing 'CHAPTER' literally.
SELECT file, line_no, value FROM book_lines WHERE strpos(value, 'CHAPTER') > 0
